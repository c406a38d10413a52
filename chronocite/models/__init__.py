"""Models trained on the citation graph to impute missing data and forecast next-year citations."""
