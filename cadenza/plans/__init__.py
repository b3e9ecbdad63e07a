"""Jobs: star builds, reports, loads, audits, analytics and models over DataFrames."""
