"""Query cost comparisons across different storage layouts of the same yellow taxi trips."""
