-- The time of the last write to either live store.
SELECT greatest((SELECT max(written_at) FROM stored_trades), (SELECT max(ts) FROM stored_prices))
