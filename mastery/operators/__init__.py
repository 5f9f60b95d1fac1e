"""DataFrame-to-DataFrame operators: statistics, joins, merges, rankings, audits."""
