-- uses: trader_days
SELECT * REPLACE (
    volume::DOUBLE AS volume, realized_pnl::DOUBLE AS realized_pnl,
    fees_paid::DOUBLE AS fees_paid, builder_fees_paid::DOUBLE AS builder_fees_paid,
    liquidation_volume::DOUBLE AS liquidation_volume, twap_volume::DOUBLE AS twap_volume
)
FROM trader_days
