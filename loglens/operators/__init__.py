"""Report, quality, window and snapshot operators over DataFrames."""
