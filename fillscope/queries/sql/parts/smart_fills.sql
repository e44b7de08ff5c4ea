-- uses: classed_fills
SELECT * FROM classed_fills WHERE trader_type = 'SMART_DIRECTIONAL'
