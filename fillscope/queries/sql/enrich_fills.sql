-- uses: typed_fills
SELECT epoch_ms(time) AS timestamp, user_address, coin, side, dir, tid,
    price::DOUBLE AS px, size::DOUBLE AS sz, notional::DOUBLE AS volume,
    pnl::DOUBLE AS closed_pnl, exchange_fee::DOUBLE AS fee,
    crossed IS FALSE AS is_maker, (dir ^@ 'Close') IS TRUE AS is_close,
    is_close AND pnl > 0 AS is_win
FROM typed_fills
