TIMESTAMPTZ '2025-07-02 12:00:00+00'
