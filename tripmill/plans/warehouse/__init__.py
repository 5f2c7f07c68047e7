"""The star schema over green and yellow trips: staging, trip fact, dimensions and revenue mart."""
