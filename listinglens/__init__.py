"""Listing analytics on Spark: cleaning, segmentation and seasonality of property listings."""
