"""Models for segmentation, forecasting, scoring and clustering spelling variants."""
