"""Report plans: each function composes operators into one lazy DataFrame."""
