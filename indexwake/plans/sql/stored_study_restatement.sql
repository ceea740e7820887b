$restatement
