-- Sick, leave and overtime flags per timesheet entry.
-- include shared/timesheet_entries.sql
SELECT entry_id, sick, leave, overtime FROM entries
