"""Column expressions shared by the jobs: cell cleaning, calendars, text and ranking."""
