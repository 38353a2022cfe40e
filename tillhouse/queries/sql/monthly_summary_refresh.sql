-- After its increments, the summary equals a full rebuild.
$monthly_summary
