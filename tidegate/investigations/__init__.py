"""Full-history detection of account takeovers, scams, money laundering and linked accounts."""
