-- Staging after loading the 2024-05-02 extract.
SELECT id AS user_id, username, display_name, created_at FROM user_snapshots
WHERE as_of = TIMESTAMPTZ '2024-05-02 00:00:00+00'
