-- uses: typed_fills
SELECT day, coalesce(builder, 'direct') AS builder,
    count(*) AS fill_count,
    count(DISTINCT user_address) AS unique_traders,
    sum(notional) AS volume,
    sum(exchange_fee) AS total_fees,
    sum(front_end_fee) AS builder_fees
FROM typed_fills
GROUP BY ALL
