(epoch_us($2) - epoch_us($1)) / 3600000000
