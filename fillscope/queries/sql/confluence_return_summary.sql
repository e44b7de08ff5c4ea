-- uses: confluence_forward_returns
SELECT horizon_hours, is_alert, count(forward_return) AS returns,
    avg(forward_return) AS mean_return, avg((forward_return > 0)::INT) AS positive_share
FROM confluence_forward_returns
GROUP BY ALL
