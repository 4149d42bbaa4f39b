"""Load orchestration: settings, write modes, schedules, dry runs and table maintenance."""
