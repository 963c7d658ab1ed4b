"""DataFrame-to-DataFrame operators for examples, models, schedules, matrices and graphs."""
