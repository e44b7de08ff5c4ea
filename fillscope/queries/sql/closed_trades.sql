-- uses: rebuilt_trades
SELECT * REPLACE (closed_pnl::DOUBLE AS closed_pnl) FROM rebuilt_trades
