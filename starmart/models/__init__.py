"""Models trained on sales data: client segmentation, revenue forecasting and non-delivery risk."""
