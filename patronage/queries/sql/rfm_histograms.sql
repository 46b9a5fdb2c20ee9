SELECT
    filter_id, metric, bin,
    (low * 30 + bin * span) / 3000 AS bin_lower,
    (low * 30 + (bin + 1) * span) / 3000 AS bin_upper,
    people
FROM histogram_bins
