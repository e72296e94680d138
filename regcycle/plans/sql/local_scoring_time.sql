-- Scoring instants as Asia/Taipei wall-clock time.
SELECT row_id, series, scored_at, timezone('Asia/Taipei', scored_at) AS scored_local FROM prediction_log
