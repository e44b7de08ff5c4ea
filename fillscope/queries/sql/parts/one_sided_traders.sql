-- uses: typed_fills
SELECT user_address,
    sum(notional) / 2 AS volume,
    count(*) / 2 AS trades,
    sum(pnl)::DOUBLE AS realized_pnl,
    sum(exchange_fee)::DOUBLE AS fees,
    sum(pnl - exchange_fee)::DOUBLE AS net_pnl,
    100 * count(*) FILTER (NOT crossed) / count(*) AS maker_pct,
    count(*) FILTER (dir ^@ 'Close') AS total_closes,
    count(*) FILTER (dir ^@ 'Close' AND pnl > 0) AS wins,
    100 * wins / nullif(total_closes, 0) AS win_rate,
    count(DISTINCT coin) AS coins_traded
FROM typed_fills
GROUP BY user_address
