-- uses: builder_days
SELECT * REPLACE (
    volume::DOUBLE AS volume, total_fees::DOUBLE AS total_fees, builder_fees::DOUBLE AS builder_fees
)
FROM builder_days
