"""Jobs that follow data while it arrives.

``answers`` tracks a campaign's answers.  Scoring, summaries and reports stay batch jobs,
because profit bands and profiles need a whole run.
"""
