-- uses: typed_fills
SELECT day, coin,
    count(*) AS fill_count,
    count(DISTINCT user_address) AS unique_traders,
    sum(notional) AS volume,
    sum(if(dir ^@ 'Open Long' OR dir ^@ 'Close Short', notional, 0)) AS buy_volume,
    sum(if(dir ^@ 'Open Short' OR dir ^@ 'Close Long', notional, 0)) AS sell_volume,
    sum(pnl) AS total_pnl,
    sum(exchange_fee) AS total_fees,
    count(liquidation) AS liquidation_count,
    sum(if(liquidation IS NULL, 0, notional)) AS liquidation_volume
FROM typed_fills
GROUP BY ALL
