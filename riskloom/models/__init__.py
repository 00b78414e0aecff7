"""Feature preparation, sampling, scaling, class weights, training, metrics
and the saved scoring bundle."""
