"""Column logic shared by the reports: rounding, ratios, calendars, exact ranks, quantiles and histograms."""
