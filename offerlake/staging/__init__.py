"""Stage each run's promotions as a JSON Lines batch for the merge."""
