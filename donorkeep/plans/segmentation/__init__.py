"""RFM donor segmentation by recency, frequency and units donated."""
