-- uses: one_sided_traders
SELECT * EXCLUDE (wins) FROM one_sided_traders
