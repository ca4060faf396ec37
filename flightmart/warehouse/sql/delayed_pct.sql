(100 * count(*) FILTER (is_delayed = 1) / nullif(count(is_delayed), 0))
