"""DuckDB SQL for the expected hourly request counts after processing all requests."""

from tripclock.plans.shared_sql import REQUESTS_CTES

HOURLY_REQUESTS = f"""
WITH {REQUESTS_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
    count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (NOT is_valid) AS rejected,
    count(DISTINCT request_id) FILTER (is_valid AND algorithm = 'gradient_boosting')
        AS boosted_requests,
    count(DISTINCT request_id) FILTER (is_valid AND algorithm = 'linear_regression')
        AS linear_requests
FROM trip_requests JOIN requests USING (request_id, received_at) GROUP BY 1"""
