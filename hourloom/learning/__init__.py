"""Models that fill gaps in logged time. Model state that grows with the firm's size is stored in tables, not vectors."""
