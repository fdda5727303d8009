SELECT * FROM stage_returns SEMI JOIN quarantine_returns USING (return_id)
