"""Reports on the revenue mart, the trip fact table and for-hire trips."""
