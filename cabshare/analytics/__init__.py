"""Reports on data quality, demand and trip shareability."""
