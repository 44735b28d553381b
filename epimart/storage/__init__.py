"""Output storage layout and the commit protocol that makes completed writes visible."""
