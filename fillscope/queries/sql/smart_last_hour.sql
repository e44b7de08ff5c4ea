-- uses: smart_fills
SELECT coin, sum(opened_long)::DOUBLE AS smart_long, sum(opened_short)::DOUBLE AS smart_short,
    smart_long / nullif(smart_short, 0) AS ls_ratio,
    count(DISTINCT user_address) AS smart_trader_count
FROM smart_fills
WHERE time >= (SELECT max(time) FROM fills) - 3600000
GROUP BY coin
