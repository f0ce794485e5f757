"""Individual reconciliation steps, run over full tables so that the output of each can be inspected."""
