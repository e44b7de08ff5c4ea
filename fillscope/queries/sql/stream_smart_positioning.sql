-- uses: smart_fills
SELECT coin, epoch_ms((time // 900000 - quarters_back) * 900000) AS window_start,
    sum(opened_long)::DOUBLE AS smart_long, sum(opened_short)::DOUBLE AS smart_short,
    smart_long / nullif(smart_short, 0) AS ls_ratio,
    count(DISTINCT user_address) AS smart_trader_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM smart_fills)
GROUP BY coin, window_start
