-- uses: position_steps
SELECT user_address, coin, time AS exit_time,
    time - lag(entry_time) OVER (PARTITION BY user_address, coin ORDER BY step)
        AS holding_period_ms,
    pnl AS closed_pnl
FROM position_steps
QUALIFY closes AND holding_period_ms IS NOT NULL
