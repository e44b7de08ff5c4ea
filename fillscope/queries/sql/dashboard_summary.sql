-- uses: profiles
SELECT sum(total_fills)::BIGINT AS total_fills,
    count(*) AS total_traders,
    max(unique_coins) AS max_daily_coins,
    round(sum(total_volume))::DOUBLE AS total_volume,
    round(sum(realized_pnl), 2)::DOUBLE AS total_realized_pnl,
    round(sum(fees_paid), 2)::DOUBLE AS total_fees,
    count(*) FILTER (trader_type = 'SMART_DIRECTIONAL') AS smart_traders,
    count(*) FILTER (trader_type = 'HFT') AS hft_traders,
    count(*) FILTER (trader_type = 'LIQUIDATOR') AS liquidators,
    count(*) FILTER (trader_type = 'RETAIL') AS retail_traders,
    round(sum(if(net_pnl > 0, net_pnl, 0)), 2)::DOUBLE AS total_profits,
    round(sum(if(net_pnl < 0, net_pnl, 0)), 2)::DOUBLE AS total_losses,
    count(*) FILTER (net_pnl > 0) AS profitable_traders,
    count(*) FILTER (net_pnl <= 0) AS losing_traders
FROM profiles
