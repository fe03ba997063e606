SELECT item_id, count(*) FILTER (is_tumbling) AS tumbling_alerts,
    max(rejected_count) FILTER (is_tumbling) AS tumbling_peak,
    count(*) AS hopping_alerts, max(rejected_count) AS hopping_peak,
    if(bool_or(is_tumbling), 'both', 'hopping_only') AS caught_by
FROM closed_alerts
GROUP BY item_id
