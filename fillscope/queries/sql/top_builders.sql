-- uses: builder_days
SELECT builder, (row_number() OVER (ORDER BY sum(volume) DESC, builder))::INT AS rank,
    sum(fill_count)::BIGINT AS fills, sum(unique_traders)::BIGINT AS trader_days,
    round(sum(volume), 2)::DOUBLE AS volume, round(sum(builder_fees), 2)::DOUBLE AS builder_fees
FROM builder_days
GROUP BY builder
QUALIFY rank <= 15
