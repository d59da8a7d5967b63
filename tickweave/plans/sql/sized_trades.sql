-- The trades with a coin and a usable volume.
SELECT * FROM stored_trades WHERE base IS NOT NULL AND isfinite(volume) AND volume > 0
