"""DataFrame operators grouped by domain: corpus, chat, tokens, trajectory, augment, logs, runs, bench, storage."""
