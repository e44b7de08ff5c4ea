-- uses: typed_fills
SELECT day, user_address,
    count(*) AS fill_count,
    sum(notional) AS volume,
    count(DISTINCT coin) AS unique_coins,
    sum(pnl) AS realized_pnl,
    sum(exchange_fee) AS fees_paid,
    sum(front_end_fee) AS builder_fees_paid,
    count(*) FILTER (crossed) AS taker_fills,
    count(*) FILTER (NOT crossed) AS maker_fills,
    count(*) FILTER (pnl > 0) AS winning_fills,
    count(*) FILTER (pnl < 0) AS losing_fills,
    count(*) FILTER (pnl != 0) AS closing_fills,
    count(*) FILTER (dir ^@ 'Open Long') AS open_long_count,
    count(*) FILTER (dir ^@ 'Open Short') AS open_short_count,
    count(liquidation) AS liquidation_fills,
    sum(if(liquidation IS NULL, 0, notional)) AS liquidation_volume,
    count(twap_id) AS twap_fills,
    sum(if(twap_id IS NULL, 0, notional)) AS twap_volume
FROM typed_fills
GROUP BY ALL
