"""The called-strike model: distributed training and batch inference of its trees on executors."""
