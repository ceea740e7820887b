"""The core event study: classify, price, hedge and summarize actions."""
