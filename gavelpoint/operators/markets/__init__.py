"""Sales by channel and location, and city selection for new stores."""
