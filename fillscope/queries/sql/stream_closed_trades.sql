-- uses: closed_trades
SELECT * FROM closed_trades
