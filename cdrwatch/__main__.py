from cdrwatch.cli import main

main()
