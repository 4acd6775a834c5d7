"""Analytics for completed business days: summaries, audits and baseline accuracy evaluation."""
