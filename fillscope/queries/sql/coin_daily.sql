-- uses: coin_days
SELECT * REPLACE (
    volume::DOUBLE AS volume, buy_volume::DOUBLE AS buy_volume, sell_volume::DOUBLE AS sell_volume,
    total_pnl::DOUBLE AS total_pnl, total_fees::DOUBLE AS total_fees,
    liquidation_volume::DOUBLE AS liquidation_volume
)
FROM coin_days
