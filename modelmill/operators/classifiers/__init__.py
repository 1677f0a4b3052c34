"""Binary classifiers over numeric feature columns, with distributed training and inference.

``kinds`` lists the available classifiers and loads saved models; ``base`` contains the shared code.
"""
