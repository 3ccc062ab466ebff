"""Historical census workbooks: shares, land, reproduction series and map data."""
