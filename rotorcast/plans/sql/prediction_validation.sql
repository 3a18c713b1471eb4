-- Predictions the scheduler cannot take: NULL or out-of-domain states.
SELECT DISTINCT seq, motor_id, millis, state,
       CASE WHEN state IS NULL THEN 'null_state' ELSE 'bad_state' END AS problem
FROM state_predictions
WHERE state IS NULL OR isnan(state) OR state NOT IN (0, 1, 2)
