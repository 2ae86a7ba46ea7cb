"""DataFrame-to-DataFrame operators.

They are lazy, except those whose docstring says they checkpoint an
intermediate result (the one-pass report, activity bouts and the learners):
those write it to the session's shared checkpoint folder when called.
"""
