SELECT * FROM advertisement
