SELECT * FROM flats
