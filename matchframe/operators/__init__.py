"""DataFrame-to-DataFrame operators: team history windows, head-to-head, standings, Elo, odds, text, evaluation."""
