from choicespark.cli import main

main()
