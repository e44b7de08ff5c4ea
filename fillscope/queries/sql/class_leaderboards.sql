-- uses: shown_profiles
WITH entries AS (
    SELECT *,
        CASE trader_type
            WHEN 'HFT' THEN exact.total_volume
            WHEN 'LIQUIDATOR' THEN exact.liquidation_volume
            ELSE exact.net_pnl
        END AS score
    FROM shown_profiles
    WHERE trader_type != 'RETAIL'
)
SELECT trader_type,
    (row_number() OVER (PARTITION BY trader_type ORDER BY score DESC, user_address))::INT AS rank,
    user_address, trades, volume, net_pnl, fees, maker_pct, win_rate,
    if(trader_type = 'HFT', round((10000 * exact.mtm_tv)::DECIMAL(38, 9), 4), edge_bps) AS edge_bps,
    sharpe,
    exact.liquidation_fills AS liq_trades,
    round((100 * exact.liquidation_pct)::DECIMAL(38, 9), 1)::DOUBLE AS liq_pct,
    round(exact.liquidation_volume, 2)::DOUBLE AS liq_volume
FROM entries
QUALIFY rank <= if(trader_type = 'SMART_DIRECTIONAL', 30, 20)
