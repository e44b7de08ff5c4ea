-- uses: typed_fills
SELECT user_address,
    count(*) AS total_trades,
    sum(notional)::DOUBLE AS total_volume,
    sum(pnl)::DOUBLE AS realized_pnl,
    sum(exchange_fee)::DOUBLE AS fees_paid,
    count(*) FILTER (NOT crossed) / count(*) AS maker_pct,
    count(DISTINCT coin) AS unique_coins,
    min(time) AS first_trade,
    max(time) AS last_trade,
    sum(abs(start_position::DECIMAL(20, 8)) * price) / count(start_position)
        AS avg_position_notional,
    total_volume / nullif(avg_position_notional, 0) AS turnover
FROM typed_fills
GROUP BY user_address
